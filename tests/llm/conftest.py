from __future__ import annotations

from hypothesis import settings

# Disable deadlines because Spark load on the machine can briefly stall any example.
settings.register_profile("patient", deadline=None)
settings.load_profile("patient")
