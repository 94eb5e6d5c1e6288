SELECT *, if(user_id IN (SELECT user_id FROM app_users), 'updated', 'inserted') AS outcome
FROM (FROM latest_exported EXCEPT FROM app_users)
UNION ALL SELECT *, 'unchanged' FROM (FROM latest_exported INTERSECT FROM app_users)
UNION ALL SELECT *, 'unchanged' FROM app_users ANTI JOIN latest_exported USING (user_id)
