"""Query logic over the shop's tables, one module per area."""
