-- Each user with all whom shared sessions connect them to.
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour
    FROM sign_ins AS a JOIN sign_ins AS b USING (user_session)
), reach AS (
    SELECT DISTINCT user_id, user_id AS reached FROM sign_ins
    UNION
    SELECT user_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
