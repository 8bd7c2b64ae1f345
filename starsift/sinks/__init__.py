"""Writers for tables, exports, landing directories and job reports."""
