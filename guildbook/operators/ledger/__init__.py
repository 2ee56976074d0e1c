"""Account openings, transfers and gifts, settled in order against shared balances."""
