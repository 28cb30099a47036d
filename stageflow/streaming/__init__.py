"""Structured Streaming jobs that keep the typed events, the session table, the daily
and overall funnels and the gap sessions current as raw event files arrive.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off; none uses a watermark, so no row is ever dropped for arriving late.
"""
