"""Batch jobs invoked by a scheduler. Each job validates its settings first and is safe to retry."""
