from hypothesis import HealthCheck, settings

# Disable timing checks: property tests share a machine with Spark, so timings are unreliable.
settings.register_profile(
    "corpus",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")
