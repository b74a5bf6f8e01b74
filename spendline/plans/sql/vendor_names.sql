SELECT lifnr, name FROM lfa1
