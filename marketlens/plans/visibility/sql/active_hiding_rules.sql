SELECT DISTINCT rule_id,
       if(regexp_full_match(text, ' *[0-9]{1,18} *'), TRY_CAST(text AS BIGINT), NULL) AS tag_id
FROM (SELECT rule_id, unnest(tag_ids) AS text FROM non_risk_rules)
