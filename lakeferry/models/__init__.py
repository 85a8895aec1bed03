"""Models trained on historical launches: copy duration, failure risk and error categories."""
