WITH w AS (SELECT conv_id, unnest(string_split(text, ' ')) AS token FROM conversations),
c AS (SELECT conv_id, token, count(*) AS count FROM w WHERE token <> '' GROUP BY ALL)
SELECT conv_id, list_sort(list({'token': token, 'count': count})) AS tokens FROM c GROUP BY conv_id
