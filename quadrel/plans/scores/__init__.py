"""Evaluation of readmission risk scores logged by external models."""
