WITH alternatives AS (SELECT rule_id, unnest(word_groups) AS terms FROM title_rules),
entries AS (SELECT rule_id, unnest(terms) AS term FROM alternatives)
SELECT rule_id, 'no_definition' AS problem FROM title_rules
    WHERE ifnull(len(word_groups), 0) = 0 AND ifnull(stem_template, '') = ''
UNION SELECT rule_id, 'no_occupation' FROM title_rules WHERE ifnull(occupation, '') = ''
UNION SELECT rule_id, 'empty_group' FROM alternatives WHERE ifnull(len(terms), 0) = 0
UNION SELECT rule_id, 'repeated_term' FROM alternatives WHERE list_unique(terms) < list_count(terms)
UNION SELECT rule_id, 'blank_term' FROM entries WHERE ifnull(trim(term, ' '), '') = ''
UNION SELECT rule_id, 'quote_in_term' FROM entries WHERE contains(term, '"')
UNION SELECT rule_id, status FROM checked_templates WHERE status <> 'ok'
UNION SELECT rule_id, 'stray_brace' FROM checked_templates
    WHERE regexp_matches(array_to_string(literals, ''), '[{}]')
