"""Structured Streaming jobs that process feeds and logs incrementally.

No job uses a watermark, because rows can arrive days late and must not be dropped. Each job stores
its checkpoint and tables in the work directory, and resumes from them on restart.
"""
