from staygauge.cli import main

main()
