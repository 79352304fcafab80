-- with facts: FROM facts_before_and_after
WITH before AS (SELECT * REPLACE (-date_id AS date_id) FROM team_days WHERE date_id < 0),
after AS (FROM team_days WHERE date_id > 0)
SELECT *, 'updated' AS merge_action FROM after SEMI JOIN before USING (team_id, date_id)
UNION ALL
SELECT *, 'inserted' FROM after ANTI JOIN before USING (team_id, date_id)
UNION ALL
SELECT *, 'kept' FROM before ANTI JOIN after USING (team_id, date_id)
