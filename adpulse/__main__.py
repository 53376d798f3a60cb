from adpulse.cli import main

main()
