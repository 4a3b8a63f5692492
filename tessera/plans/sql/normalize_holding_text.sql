SELECT holding_id,
       CASE WHEN trim(owner_name) <> '' THEN
         array_to_string(list_transform(string_split(trim(owner_name), ' '),
                         lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), ' ') END AS display_name,
       upper(trim(currency)) AS currency_code
FROM holdings
