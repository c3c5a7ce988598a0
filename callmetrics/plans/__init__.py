"""The model build and the reports composed from it."""
