SELECT cc_num, job,
       CASE WHEN job IS NOT NULL THEN
         array_to_string(list_transform(string_split(job, ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')
       END AS job_title
FROM card_holders
