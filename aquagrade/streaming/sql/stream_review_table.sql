SELECT * FROM ${grade_results_for_review with input_results=apply_result_changes}
