SELECT job_id, epoch, feed_id, state, rule_ids FROM newest_updates
