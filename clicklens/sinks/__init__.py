"""Output tables: plain writes, upserted partitions, the bitmap state store, the topic publisher."""
