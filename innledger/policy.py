"""Business rule constants for the hotel chain."""

# Six-hour reception slots, ordered by start time: 01:00, 07:00, 13:00 and 19:00.
RECEPTION_SLOTS = ("Notte", "Mattino", "Pomeriggio", "Sera")

STAFF_ROLES = ("employee", "manager", "cleaner", "receptionist")

# Required role, paid hours and daily limit per employee, keyed by shift type.
SHIFT_ROLE = {"reception_shift": "receptionist", "cleaning_shift": "cleaner"}
SHIFT_HOURS = {"reception_shift": 6, "cleaning_shift": 1}
MAX_SHIFTS_PER_DAY = {"reception_shift": 1, "cleaning_shift": 6}

# Reservations for the same restaurant table must be more than three hours apart.
SITTING_GAP_SECONDS = 3 * 3600

# A client is a high spender if any single bill exceeds this amount.
HIGH_SPEND_THRESHOLD = 1000

# Maximum balance per account type, set by the column's data type or a stricter check constraint.
BALANCE_LIMITS = {
    "bill": "99999.99",
    "receptionist": "999999.99",
    "cleaner": "999999.00",
}

# Loyalty tiers: 5% for more than five bookings, 10% for more than three visits in one year.
REGULAR_BOOKINGS, REGULAR_PCT = 5, 5
FREQUENT_VISITS, FREQUENT_PCT = 3, 10
