SELECT h.holding_id, h.owner_id, h.currency, h.amount,
       CASE WHEN h.currency IS NULL THEN 'null_currency' WHEN r.currency IS NULL THEN 'unknown_currency'
            ELSE 'null_amount' END AS reject_reason
FROM holdings h LEFT JOIN fx_rates r ON upper(trim(h.currency)) = r.currency
WHERE h.currency IS NULL OR r.currency IS NULL OR h.amount IS NULL
