SELECT * FROM matched_jobs
