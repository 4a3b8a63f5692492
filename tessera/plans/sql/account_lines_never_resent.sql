SELECT l.file, l.line_no, l.line
FROM account_txns l
WHERE l.file LIKE '%/batch-%'
  AND NOT EXISTS (SELECT 1 FROM account_txns r WHERE r.file LIKE '%/resend-%' AND r.line = l.line)
