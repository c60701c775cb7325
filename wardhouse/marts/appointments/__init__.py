"""Bookings, their associated visits, and the queues reported to the insurer."""

from wardhouse.marts.appointments.clinic_queue import (
    clinic_waiting_times,
    fact_clinic_queue,
)
from wardhouse.marts.appointments.insurer_queue import (
    appointment_hours_and_quota,
    fact_appointment_queue_ehr,
    fact_appointment_queue_his,
)
from wardhouse.marts.appointments.queue_candidates import audit_queue_candidates
from wardhouse.marts.appointments.upcoming import fact_upcoming_appointments

__all__ = [
    "appointment_hours_and_quota",
    "audit_queue_candidates",
    "clinic_waiting_times",
    "fact_appointment_queue_ehr",
    "fact_appointment_queue_his",
    "fact_clinic_queue",
    "fact_upcoming_appointments",
]
