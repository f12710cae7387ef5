"""Class-balanced boosted trees: fitting, scoring, validation and inspection."""
