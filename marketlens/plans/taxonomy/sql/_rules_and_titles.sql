-- Keyword sets and templates written out in full, and every term tried on every title.
keyword_sets AS (
    SELECT * FROM (
        SELECT rule_id, [[t FOR t IN g IF t IS NOT NULL] FOR g IN word_groups] AS terms
        FROM title_rules
    )
    WHERE len(terms) > 0 AND len([g FOR g IN terms IF len(g) > 0]) = len(terms)
),
keyword_phrases AS (
    WITH RECURSIVE growing (rule_id, remaining, phrases) AS (
        SELECT rule_id, terms[2:], terms[1] FROM keyword_sets
        UNION ALL
        SELECT rule_id, remaining[2:],
               flatten([[p || ' ' || t FOR t IN remaining[1]] FOR p IN phrases])
        FROM growing WHERE len(remaining) > 0
    )
    SELECT rule_id, phrases FROM growing WHERE len(remaining) = 0
),
checked_templates AS (
    SELECT *, CASE WHEN list_count(slots) < len(slots) THEN 'unknown_macro'
                   WHEN list_sum([ln(len(s)) FOR s IN slots]) > ln(10000.5) THEN 'too_large'
                   ELSE 'ok' END AS status
    FROM (
        SELECT rule_id, regexp_split_to_array(stem_template, '\{\{[^{}]*\}\}') AS literals,
               [CASE name WHEN 'fr_''' THEN ['', 'd''', 'd‘', 'l''', 'l‘']
                          WHEN 'fr_e' THEN ['e', 'è', 'é', 'ê']
                          WHEN 'fr_s' THEN ['', 's']
                          WHEN 'fr_lesa' THEN ['l', 'le', 'les', 'ux'] END
                FOR name IN regexp_extract_all(stem_template, '\{\{([^{}]*)\}\}', 1)] AS slots
        FROM title_rules
        WHERE stem_template IS NOT NULL
    )
),
template_phrases AS (
    WITH RECURSIVE growing (rule_id, slots, literals, phrases) AS (
        SELECT rule_id, slots, literals[2:], literals[:1] FROM checked_templates WHERE status = 'ok'
        UNION ALL
        SELECT rule_id, slots[2:], literals[2:],
               flatten([[p || o || literals[1] FOR o IN slots[1]] FOR p IN phrases])
        FROM growing WHERE len(slots) > 0
    )
    SELECT rule_id, phrases FROM growing WHERE len(slots) = 0
),
titled_snapshots AS (
    SELECT job_id, epoch, country, tokens, array_to_string(tokens, ' ') AS title_text
    FROM job_snapshots
    JOIN (
        SELECT title, [
            lower(t) FOR t IN regexp_extract_all(title, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*')
        ] AS tokens
        FROM (SELECT DISTINCT title FROM job_snapshots)
    ) USING (title)
    WHERE len(tokens) > 0
),
title_runs AS (
    SELECT title_text, unnest(flatten([
               [tokens[i:j] FOR j IN range(i, len(tokens) + 1)] FOR i IN range(1, len(tokens) + 1)
           ])) AS run
    FROM (SELECT DISTINCT title_text, tokens FROM titled_snapshots)
),
template_runs AS (
    SELECT rule_id, [
        lower(t) FOR t IN regexp_extract_all(phrase, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*')
    ] AS run
    FROM (SELECT rule_id, unnest(phrases) AS phrase FROM template_phrases)
),
-- Templates too large to write out are grown against each title for as long as they occur in it.
template_titles AS (
    WITH RECURSIVE growing (rule_id, title_text, slots, literals, phrase) AS (
        SELECT DISTINCT rule_id, title_text, slots, literals[2:], literals[1]
        FROM checked_templates, (SELECT DISTINCT title_text FROM titled_snapshots)
        WHERE status = 'too_large'
        UNION
        SELECT rule_id, title_text, slots[2:], literals[2:], phrase || unnest(slots[1]) || literals[1]
        FROM growing
        WHERE contains(title_text, lower(array_to_string(
            regexp_extract_all(phrase, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*'), ' ')))
    )
    SELECT rule_id, title_text FROM title_runs JOIN template_runs USING (run)
    UNION
    SELECT rule_id, title_text FROM growing JOIN title_runs USING (title_text)
    WHERE len(slots) = 0 AND run = [
        lower(t) FOR t IN regexp_extract_all(phrase, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*')
    ]
),
rule_terms AS (
    SELECT rule_id, place, group_count,
           lower(array_to_string(
               regexp_extract_all(term, '[\pL\pM\pN]+(?:[''‘’][\pL\pM\pN]+)*'), ' '
           )) AS term
    FROM (
        SELECT *, unnest(alternatives) AS term
        FROM (
            SELECT rule_id, len(terms) AS group_count, unnest(terms) AS alternatives,
                   generate_subscripts(terms, 1) AS place
            FROM keyword_sets
        )
    )
),
matched_titles AS (
    SELECT title_text, rule_id
    FROM (SELECT DISTINCT title_text FROM titled_snapshots)
    JOIN (SELECT DISTINCT term FROM rule_terms)
        ON contains(' ' || title_text || ' ', ' ' || term || ' ')
    JOIN rule_terms USING (term)
    GROUP BY title_text, rule_id, group_count
    HAVING count(DISTINCT place) = group_count
),
matched_jobs AS (
    SELECT job_id, rule_id, min(epoch) AS first_epoch
    FROM titled_snapshots JOIN matched_titles USING (title_text)
    GROUP BY ALL
)
