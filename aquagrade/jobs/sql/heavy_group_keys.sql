SELECT actgrp_char, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ${member_rows}
GROUP BY actgrp_char
QUALIFY 200 * approx_rows >= total_rows
