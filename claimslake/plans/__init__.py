"""Per-feed typing and validation, gold views and reports as DataFrame plans."""
