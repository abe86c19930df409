"""Feature engineering for the modeling table: one row per team and match, with form, strength and efficiency."""
