"""Data cleaning: rule-based labels, area imputation, spelling variants and conformed offenses."""
