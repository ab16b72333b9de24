-- Endorsement times parsed only when written exactly as yyyy-MM-dd HH:mm:ss.
SELECT id, endorsment_time,
       CASE WHEN regexp_full_match(endorsment_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_cast(endorsment_time AS TIMESTAMP) END AS endorsed_at
FROM endorsments
