-- The flags whose type has a code.
SELECT * FROM anomalies SEMI JOIN ${anomaly_codes} USING (anomaly_type)
