"""End-to-end models, loads, monitors and reports built from the operators."""
