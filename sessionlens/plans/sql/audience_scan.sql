SELECT DISTINCT user_id FROM segment_members
