"""Static timetable loading and schedule adherence queries."""
