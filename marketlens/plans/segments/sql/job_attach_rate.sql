SELECT * FROM job_rates WHERE snapshot_day = DATE '2023-08-21'
