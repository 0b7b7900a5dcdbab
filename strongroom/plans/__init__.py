"""Pipelines that span several layers: scheduled refresh, end-to-end run and data erasure."""
