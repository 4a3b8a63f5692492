SELECT cc_num, first, last, gender, street, city, state, zip, lat, long,
       CASE WHEN trim(job) IN ('?', 'NULL') THEN NULL ELSE job END AS job, dob
FROM card_holders
