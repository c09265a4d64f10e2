"""Pattern mining: association rules, locations, site usage and drift."""
