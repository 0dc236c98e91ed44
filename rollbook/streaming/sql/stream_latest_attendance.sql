SELECT * FROM ${latest_attendance_view}
