"""DataFrame operators: table rules, identity keys, storage layouts and joins."""
