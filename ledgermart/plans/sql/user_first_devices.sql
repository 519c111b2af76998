SELECT * FROM first_devices
