SELECT CASE WHEN r_name IN ('AMERICA', 'EUROPE') THEN r_name ELSE 'OTHER' END AS territory,
       CAST(o_orderdate AS DATE) AS order_date, sum(coalesce(o_totalprice, 0)) AS total_sales,
       max(coalesce(o_totalprice, 0)) AS largest_order, min(coalesce(o_totalprice, 0)) AS smallest_order,
       avg(coalesce(o_totalprice, 0)) AS mean_order, count(*) AS orders
FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
LEFT JOIN region ON n_regionkey = r_regionkey
WHERE month(o_orderdate) = 5 GROUP BY 1, 2
