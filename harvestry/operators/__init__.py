"""DataFrame operators: inventory, keyed stores, detail extraction, legacy harvester rules."""
