"""Question answering over recorded consultations, with each question's context limited to its own patient."""
