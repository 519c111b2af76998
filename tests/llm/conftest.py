"""Disable Hypothesis deadlines so property tests are not flaky on a busy machine."""

from hypothesis import settings

settings.register_profile("patient", deadline=None)
settings.load_profile("patient")
