"""Data quality audits of inputs and history: violated assumptions, dropped rows and load errors."""
