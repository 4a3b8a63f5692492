SELECT h.category,
       coalesce(sum(CASE WHEN h.amount IS NOT NULL THEN h.amount / r.units_per_usd END), 0) AS balance_usd,
       count(*) AS holdings
FROM holdings h LEFT JOIN fx_rates r ON upper(trim(h.currency)) = r.currency
GROUP BY h.category
