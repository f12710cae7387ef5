"""Structured Streaming jobs over the payment tables.

Each job reads all unprocessed input files, updates its tables under ``out_dir`` and returns their
current contents. When rerun with the same ``out_dir``, it resumes from its checkpoint. No job
sets a watermark, because late-arriving records must never be dropped.
"""
