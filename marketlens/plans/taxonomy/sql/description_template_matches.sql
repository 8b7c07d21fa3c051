WITH runs AS (
    SELECT job_id, unnest([tokens[i:i + n - 1] FOR i IN range(1, len(tokens) - n + 2)]) AS run
    FROM (
        SELECT job_id, [
            lower(t) FOR t IN regexp_extract_all(description, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*')
        ] AS tokens
        FROM job_snapshots
    ), (SELECT DISTINCT len(run) AS n FROM template_runs WHERE n > 0)
)
SELECT job_id, rule_id, list_sort(list(DISTINCT array_to_string(run, ' '))) AS found_phrases
FROM runs JOIN template_runs USING (run)
GROUP BY job_id, rule_id
