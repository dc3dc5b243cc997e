-- Every message of the fin.income topic, duplicates included.
SELECT topic, kpartition, koffset, key, value, published_at FROM market_messages WHERE topic = 'fin.income'
