WITH nodes AS (
    SELECT week_start, job_key, revenue_cents,
           unnest(list_distinct(flatten([
               [left(code, n) FOR n IN range(1, length(code) + 1) IF code[n + 1] IN ('_', '')]
               FOR code IN occupations IF code IS NOT NULL
           ]))) AS node
    FROM charges
)
SELECT week_start, node, CAST(len(string_split(node, '_')) AS INTEGER) AS node_depth,
       CAST(cents AS BIGINT) AS revenue_cents, job_count,
       sign(cents) * ((20000 * abs(cents) + job_count) // nullif(2 * job_count, 0)) / 1e6
           AS revenue_per_job
FROM (
    SELECT week_start, node, ifnull(sum(revenue_cents), 0) AS cents,
           count(DISTINCT job_key) AS job_count
    FROM nodes
    GROUP BY ALL
)
