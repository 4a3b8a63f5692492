WITH c AS (
  SELECT h.owner_id, h.kind, h.amount / r.units_per_usd AS amount_usd
  FROM holdings h JOIN fx_rates r ON upper(trim(h.currency)) = r.currency
  WHERE h.amount IS NOT NULL
)
SELECT owner_id,
       sum(CASE WHEN kind = 'asset' THEN amount_usd ELSE 0 END) AS assets_usd,
       sum(CASE WHEN kind = 'liability' THEN amount_usd ELSE 0 END) AS liabilities_usd,
       sum(CASE WHEN kind = 'asset' THEN amount_usd ELSE 0 END)
         - sum(CASE WHEN kind = 'liability' THEN amount_usd ELSE 0 END) AS net_worth_usd,
       count(*) AS holdings
FROM c GROUP BY owner_id
