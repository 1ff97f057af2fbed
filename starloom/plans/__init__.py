"""Jobs: silver, star schema, name-keyed star, incremental loads, reports and audits."""
