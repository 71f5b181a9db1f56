"""Pure, row-level column expressions that Catalyst can inline into any query plan."""
