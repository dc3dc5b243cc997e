-- Newest version per (topic, symbol, qidx) and the number of versions in the group.
WITH n AS (
  SELECT d.*, m.published_at FROM ({date_normalization}) d
  JOIN market_messages m USING (topic, kpartition, koffset)
  WHERE d.symbol IS NOT NULL AND d.qidx IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, symbol, qidx
                               ORDER BY accepted_at DESC NULLS LAST, published_at DESC, kpartition DESC, koffset DESC) AS rn,
         count(*) OVER (PARTITION BY topic, symbol, qidx) AS nv
  FROM n
)
SELECT topic, symbol, qidx, kpartition, koffset, accepted_at, CAST(nv AS INTEGER) AS n_versions FROM r WHERE rn = 1
