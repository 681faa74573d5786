"""Column expressions: payload codec, pricing, zone codes and time buckets."""
