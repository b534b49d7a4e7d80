"""Column expressions: driver type, channel, phone prefixes, reason text, flags and labels."""
