SELECT job_id, epoch AS last_epoch, min(state) AS state,
       list_sort(list_distinct(flatten(list(ifnull(ids, []))))) AS rule_ids
FROM (SELECT * FROM updates QUALIFY epoch = max(epoch) OVER (PARTITION BY job_id))
GROUP BY job_id, epoch
