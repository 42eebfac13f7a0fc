"""Nightly batch that builds eight datasets from the four main tables, written in place or published as a release."""
