"""Column expressions shared by the jobs; all run inside the JVM."""

from payguard.functions.geo import haversine_km
from payguard.functions.money import money, money_sum
from payguard.functions.time import event_time

__all__ = ["haversine_km", "money", "money_sum", "event_time"]
