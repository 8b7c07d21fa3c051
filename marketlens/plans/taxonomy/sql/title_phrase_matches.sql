WITH wanted AS (
    SELECT rule_id, [
        lower(t) FOR t IN regexp_extract_all(phrase, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*')
    ] AS run
    FROM (SELECT rule_id, unnest(phrases) AS phrase FROM keyword_phrases)
)
SELECT job_id, rule_id, min(epoch) AS first_epoch
FROM title_runs JOIN wanted USING (run) JOIN titled_snapshots USING (title_text)
GROUP BY ALL
