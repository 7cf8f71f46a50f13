"""CPU, process and disk behaviour of hosts."""
