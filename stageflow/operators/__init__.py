"""Funnel operators: lazy DataFrame-to-DataFrame functions over typed events or sessions."""
