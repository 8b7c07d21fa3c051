-- strip_accents composes Hangul again, so this statement holds for other scripts only.
SELECT regexp_replace(strip_accents(regexp_replace(token, '^[dl][''‘’]', '')), 's$', '') AS stem,
       list(DISTINCT token ORDER BY token) AS variants, count(DISTINCT job_id) AS job_count
FROM (SELECT job_id, unnest(tokens) AS token FROM titled_snapshots)
WHERE stem <> ''
GROUP BY stem
HAVING count(DISTINCT token) > 1
