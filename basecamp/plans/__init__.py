"""Composition of the models into build and refresh jobs."""
